"""Restartable streaming jobs that incrementally load each warehouse layer from the previous one."""

from reelmart.llm.cli import main

main()

"""Native memory trimming for long-running applications."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_SIGNATURE = (
    "javax.management.ObjectName",
    "java.lang.String",
    "[Ljava.lang.Object;",
    "[Ljava.lang.String;",
)


def release_native_memory(spark: SparkSession) -> str | None:
    """Release the driver JVM's freed native memory to the OS and return the command's output.

    Compiling code for many different plans causes spikes in off-heap usage, and the C allocator
    retains that memory afterwards. Returns None if the JVM does not support the trim command.
    """
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    arg_types, args = (
        new_array(cls, len(_SIGNATURE)) for cls in (jvm.Class, jvm.Object)
    )
    for index, class_name in enumerate(_SIGNATURE):
        arg_types[index] = jvm.Class.forName(class_name)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is private, so call it through its interface.
    method = jvm.Class.forName("javax.management.MBeanServer").getMethod(
        "invoke", arg_types
    )
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    try:
        return method.invoke(mbean_server, args)
    except Py4JJavaError:
        return None

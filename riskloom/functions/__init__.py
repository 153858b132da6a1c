"""Row-wise column functions. All of them use built-in Spark expressions and run in the JVM."""

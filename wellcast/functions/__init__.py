"""Native column expressions. All run in the JVM and none triggers a Spark job."""

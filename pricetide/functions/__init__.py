"""Column expressions. All are native Spark SQL and work with ANSI mode on or off."""

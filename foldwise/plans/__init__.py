"""Ready-made jobs. Each public job takes a SparkSession and the folder holding the input
tables and returns a DataFrame; jobs that publish a layer also write it under the session's
shared checkpoint folder."""

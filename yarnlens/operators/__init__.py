"""Report and job operators: DataFrame in, DataFrame out, built from Spark expressions."""

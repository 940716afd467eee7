"""Row-wise Spark SQL expressions: value cleaning, geometry, projection and plot features."""

"""Turn clinical JSON resources into versioned, analysis-ready tables on Spark."""

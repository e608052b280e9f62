"""Film-catalogue preparation and viewing analytics on Apache Spark."""

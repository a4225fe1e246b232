"""A Spark medallion warehouse (bronze, silver, gold) for dividend feeds, with data quality audits and analytics."""

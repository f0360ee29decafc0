"""DataFrame-to-DataFrame operators of the warehouse: cleansing, silver, gold,
exploration, trends, reports, data quality, estimates and models."""

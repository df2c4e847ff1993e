"""Schema definitions, table storage, the calendar dimension and the CSV reader."""

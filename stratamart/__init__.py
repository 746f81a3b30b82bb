"""A medallion sales warehouse on PySpark that builds a validated star schema and reports from raw CRM and ERP feeds."""

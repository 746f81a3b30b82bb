"""Maintenance jobs for stored silver tables: schema migrations, code mapping updates and data quality remediation."""

"""Generic, skew-tolerant DataFrame operators with no CRM- or ERP-specific logic."""

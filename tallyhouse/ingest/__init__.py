"""Ingestion of ERP snapshots, incremental CRM and bank data, and spreadsheets, plus load control tables."""

"""Warehouse test suite. All people, companies, amounts and credentials in the test data are fictitious."""

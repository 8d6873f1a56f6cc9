"""A company data warehouse on Spark: ERP, CRM and bank loads, and the reports built on them."""

from tallyhouse.session import create_session, scratch_scope
from tallyhouse.settings import Settings
from tallyhouse.warehouse import Warehouse, model

__all__ = ["Settings", "Warehouse", "create_session", "model", "scratch_scope"]

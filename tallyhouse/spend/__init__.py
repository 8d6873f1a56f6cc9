"""Spend: bank activity, card spend, tool seats and expense categories."""

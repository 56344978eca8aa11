"""Column expressions shared by the operators."""

from airlens.functions import calendar, geo, labels, parsing

__all__ = ["calendar", "geo", "labels", "parsing"]

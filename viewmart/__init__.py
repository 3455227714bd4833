"""Turn daily television viewing logs into subscriber profiles, warehouse tables and data marts on Spark."""

from viewmart.rules import DEFAULT_RULES, Category, Rules
from viewmart.window import ReportingWindow

__all__ = ["DEFAULT_RULES", "Category", "ReportingWindow", "Rules"]

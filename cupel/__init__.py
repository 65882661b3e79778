"""Cupel transforms raw account feeds into bronze, silver and gold tables with PySpark."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())

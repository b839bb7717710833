"""Fixtures of all tests."""

import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parent))

from table_checks import odd, sf0001, spark

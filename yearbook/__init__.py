"""Yearbook: Spark jobs that turn feeds of yearly country indicators into panels, reports and models."""

from yearbook.model import MEASURES, Period

__all__ = ["MEASURES", "Period"]

"""Daily market bars on Spark: collect, clean, enrich, store and analyse them."""

from marketbars.settings import IndicatorSettings, Period

__all__ = ["IndicatorSettings", "Period"]

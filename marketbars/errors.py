"""Exception types that callers may want to handle separately."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class NoDataError(ValueError):
    """Raised when a run finds no bars. The previous output is left unchanged."""


class TickerNotFoundError(FileNotFoundError):
    """Raised when the bar store has no bars for the requested ticker."""

"""Custom exceptions raised by the library."""


class DataError(ValueError):
    """The input is insufficient for the job, or fails a validation the caller requested."""


class BundleError(ValueError):
    """A saved model bundle is missing or invalid for scoring."""


class ConcurrentWriteError(RuntimeError):
    """Another run published to the same path first."""

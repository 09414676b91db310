"""Exceptions raised when a job rejects its input."""


class SiftlineError(Exception):
    """Base class for errors that the caller must resolve."""


class InvalidInput(SiftlineError, ValueError):
    """An argument, file or dataset schema is invalid."""


class UnsupportedPipeline(InvalidInput):
    """A saved Spark ML pipeline has stages or settings that ``Model`` does not support."""


class NotEnoughRows(SiftlineError):
    """There are too few labelled rows to train on."""


class EmptyInput(SiftlineError):
    """The input has no records to score."""


class ModelNotFound(SiftlineError):
    """No model is saved under the given name or folder."""


class ConcurrentWrite(SiftlineError):
    """The write was not committed because another writer modified the store concurrently."""

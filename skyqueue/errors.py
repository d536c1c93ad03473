"""Application exceptions raised by jobs, as opposed to failures in Spark itself."""


class SkyQueueError(Exception):
    """Base class for all exceptions in this package."""


class ValidationError(SkyQueueError):
    """Submitted data is unreadable or violates a validation rule that the caller chose to enforce."""


class IntegrityError(SkyQueueError):
    """A stored table violates a key constraint, or an id range is exhausted."""


class ConfigurationError(SkyQueueError):
    """A job's configuration references something that does not exist, such as an unknown plan or observatory."""


class OutputExistsError(SkyQueueError):
    """The output already exists and overwrite was not requested."""

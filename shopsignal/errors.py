"""Exceptions for job failures that an operator can act on."""


class JobError(RuntimeError):
    """A job cannot continue; the message explains why."""


class MissingSourceError(JobError):
    """No data exists at an input path."""


class BadExportError(JobError):
    """A replay in strict mode found a numeric field that cannot be parsed."""


class EmptyTableError(JobError):
    """A table that downstream stages depend on has no rows."""


class MissingLabelError(JobError):
    """Training or evaluation data is missing the positive or negative class."""


class NoModelError(JobError):
    """The registry has no usable version of the requested model."""


class DataLossError(JobError):
    """A job's output does not account for all of its input."""

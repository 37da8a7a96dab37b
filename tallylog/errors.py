"""Errors that stop a job before it loses or corrupts data."""


class TallylogError(Exception):
    """Base class for all errors raised by this library."""


class InvalidRecordError(TallylogError):
    """Raised when a job in strict mode encounters an invalid payload."""


class UnnamedStateError(TallylogError):
    """Raised when explicit names are required but a state store or hand-off is unnamed."""


class StateMismatchError(TallylogError):
    """Raised when saved state is incompatible with the job that loads it."""


class StateLossError(TallylogError):
    """Raised when state is missing or would be lost in a migration."""


class UnnamedStateWarning(UserWarning):
    """Warns that a job uses auto-generated state names, so editing it will reset its state."""

"""Application-level exceptions raised by jobs."""


class JobError(RuntimeError):
    """Raised when a job's input is missing or invalid, or its output fails validation."""

"""Exceptions that abort a job before it can corrupt a table."""


class CropClimateError(Exception):
    """Base class of all errors raised by this library."""


class MissingTableError(CropClimateError):
    """A required table does not exist."""


class SchemaMismatchError(CropClimateError):
    """A table or a batch of rows lacks the expected columns or types."""


class RejectedInputError(CropClimateError):
    """A job in strict mode received input that it would otherwise quarantine."""


class RunValidationError(RejectedInputError):
    """A strict run failed validation before overwriting any table.

    ``faults`` is the number of validation failures listed in the report.
    """

    def __init__(self, fault_count: int, report_path: str):
        super().__init__(
            f"{fault_count} faults stop the run; they are listed in {report_path}"
        )
        self.faults = fault_count


class RewrittenSourceError(CropClimateError):
    """Source rows that a stream has already processed were overwritten."""


class ConvergenceError(CropClimateError):
    """An iterative fit did not converge within the iteration limit."""


class EmptyCatalogError(CropClimateError):
    """The downloaded station catalog contains no stations."""


class ConcurrentWriteError(CropClimateError):
    """Another writer modified the table during this write."""


class ReconciliationError(CropClimateError):
    """Tables or totals failed a reconciliation check."""

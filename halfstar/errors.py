"""Errors raised by the library."""


class DataCheckError(ValueError):
    """Raised when a data quality check fails, stopping the job before it publishes invalid output."""


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit stops improving before reaching its tolerance."""

    def __init__(self, sweeps: int, gap: float):
        super().__init__(
            f"The fit stalled after {sweeps} sweeps, with an effect {gap} away from its best value"
        )
        self.sweeps = sweeps
        self.gap = gap

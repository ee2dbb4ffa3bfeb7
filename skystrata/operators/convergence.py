"""Convergence checks for iterative fits. The iteration limit is only a safeguard against infinite loops."""


class ConvergenceError(Exception):
    """Raised when a fit reaches its iteration limit without converging."""


def require_converged(iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        raise ConvergenceError(
            f"the fit has not converged after {iterations} iterations"
        )

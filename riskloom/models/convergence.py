"""An iteration limit that raises when reached, so it cannot be mistaken for convergence."""

from collections.abc import Iterator


class NotConvergedError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging."""


def iterate_or_raise(max_iterations: int, model_name: str) -> Iterator[int]:
    """Yield iteration indices, raising ``NotConvergedError`` if the caller exhausts them."""
    yield from range(max_iterations)
    raise NotConvergedError(
        f"The fit of {model_name} did not settle within {max_iterations} steps."
    )

"""Convergence logging for iterative model fitting."""

import logging


def log_convergence(
    logger: logging.Logger, iterations: int, max_iterations: int
) -> None:
    if iterations < max_iterations:
        logger.info("The fit converged after %d iterations", iterations)
    else:
        logger.warning("The fit did not converge within %d iterations", max_iterations)

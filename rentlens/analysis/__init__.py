"""Reports over logged predictions: accuracy, errors, residuals and investment opportunities."""

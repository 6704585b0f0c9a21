"""Build and publish the matrices and audit sheet of the daily end-of-line report."""

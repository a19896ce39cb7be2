"""Exceptions raised for invalid input, as opposed to programming errors."""


class InputError(ValueError):
    """The input data or configuration is invalid for the requested job."""


class MissingColumnError(InputError):
    """A required column is missing from the input."""

    def __init__(self, missing: list[str]):
        suffix = f" and {len(missing) - 1} more" if len(missing) > 1 else ""
        super().__init__(f"The input lacks the column {missing[0]!r}{suffix}")
        self.missing = missing


class CannotFitError(InputError):
    """There are too few valid rows, or too little variation, to split the data or fit a model."""

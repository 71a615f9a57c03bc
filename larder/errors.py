"""User-facing exceptions for invalid input."""


class LarderError(Exception):
    """Base class for errors the user can fix. The CLI reports them as one-line messages."""


class ChoiceError(LarderError, ValueError):
    """An option value is not one of the available choices."""


class DumpError(LarderError, ValueError):
    """A dump cannot be loaded in its current form."""


class LayoutError(LarderError, ValueError):
    """A table layout is malformed or does not match the dump."""


class MissingTableError(LarderError, KeyError):
    """A table required by a job is missing from the catalog."""

    def __str__(self) -> str:
        return str(self.args[0])


class MixedCatalogError(LarderError, ValueError):
    """A job's input tables come from different imports, where the same id refers to different products."""


class TrainingError(LarderError, ValueError):
    """The requested model cannot be trained on the data."""

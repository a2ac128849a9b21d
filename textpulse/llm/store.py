"""Results that later steps read more than once."""

from textpulse.session import stored

__all__ = ["stored"]

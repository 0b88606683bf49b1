"""Column expressions: nights, path keys, sky coordinates and FITS cards."""

from . import cards, nights, paths, sky

__all__ = ["cards", "nights", "paths", "sky"]

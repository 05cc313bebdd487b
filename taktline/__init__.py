"""Assembly-line operations analytics on PySpark."""

from taktline.operators.filters import narrow
from taktline.session import build_session
from taktline.sources.plant import Plant
from taktline.standards import Line, Thresholds

__all__ = ["Line", "Plant", "Thresholds", "build_session", "narrow"]

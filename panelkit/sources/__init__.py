"""Inputs and outputs: declared schemas, readers, writers and the run workspace."""

from panelkit.sources.panel import Panel, load_panel
from panelkit.sources.workspace import Workspace

__all__ = ["Panel", "Workspace", "load_panel"]

"""The panel analysis stages, composed from the operators in their fixed order."""

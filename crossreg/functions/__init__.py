"""Column functions for legacy text, types and report labels."""

"""operators of cotally."""

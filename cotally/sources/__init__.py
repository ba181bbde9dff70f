"""sources of cotally."""

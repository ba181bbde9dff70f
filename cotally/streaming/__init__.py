"""streaming of cotally."""

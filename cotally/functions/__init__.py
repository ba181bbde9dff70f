"""functions of cotally."""

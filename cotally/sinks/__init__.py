"""sinks of cotally."""

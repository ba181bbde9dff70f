"""plans of cotally."""

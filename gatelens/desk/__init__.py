"""Views of scored events for security analysts: queues, charts, entity pages and verdicts."""

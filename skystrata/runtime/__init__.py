"""The session and its surroundings: settings, files, scratch storage, and running jobs and streams."""

"""The warehouse's data work, as DataFrame -> DataFrame functions."""

"""Table builders, reports and loads for the music and housing stars."""

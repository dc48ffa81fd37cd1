"""Jobs and full refresh plans built from the operators."""

"""Entity resolution jobs that match noisy log and catalogue text to songs and artists."""

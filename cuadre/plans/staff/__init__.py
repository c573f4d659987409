"""Staff jobs: generate usernames and initial passwords, and run checks before issuing them."""

"""Job entry points that take storage paths and are run by a scheduler or from the CLI."""

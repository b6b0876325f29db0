"""Sales fact table: signed sales lines and their documents."""

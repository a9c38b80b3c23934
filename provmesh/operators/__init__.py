"""DataFrame operators: survivorship, links, publishing, quality, history and activity."""

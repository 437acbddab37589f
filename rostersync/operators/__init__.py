"""DataFrame operators: entries, merge, reports, reporting tree, feed, tracker and avatars."""

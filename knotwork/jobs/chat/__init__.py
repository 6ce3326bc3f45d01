"""Chat memory jobs for the conversation store, its call log and node citations."""

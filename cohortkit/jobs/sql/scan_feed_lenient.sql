-- uses: _feed
SELECT * FROM typed

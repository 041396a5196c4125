SELECT album_id,
       arg_min(album, {'d': disc_number, 't': track_number, 's': store_id}) AS name,
       arg_min_null(album_artist, {'d': disc_number, 't': track_number, 's': store_id}) AS album_artist,
       arg_min(artist, {'d': disc_number, 't': track_number, 's': store_id}) AS artist,
       arg_min_null(artist_id[1], {'d': disc_number, 't': track_number, 's': store_id}) AS artist_id,
       arg_min_null(year, {'d': disc_number, 't': track_number, 's': store_id}) AS year,
       arg_min_null(album_art_ref[1].url, {'d': disc_number, 't': track_number, 's': store_id}) AS arturl,
       list({'store_id': store_id, 'title': title, 'disc_number': disc_number, 'track_number': track_number,
             'duration_millis': duration_millis} ORDER BY disc_number, track_number, store_id) AS tracks
FROM store_tracks GROUP BY album_id

WITH {{dump}}
SELECT file_no, record_no, path_pos, id_product, len(pieces)::INT AS piece_count,
       pieces[1] AS root_piece, pieces[-1] AS leaf_piece
FROM dump_path

"""Picture files for tests."""


def encoded(spark, pixels, fmt):
    """The pixels (height, width, 3) as a file of that format, written by the Java runtime."""
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(pixels.shape[1], pixels.shape[0], jvm.java.awt.image.BufferedImage.TYPE_INT_RGB)
    for y, row in enumerate(pixels.tolist()):
        for x, (r, g, b) in enumerate(row):
            image.setRGB(x, y, r << 16 | g << 8 | b)
    out = jvm.java.io.ByteArrayOutputStream()
    assert jvm.javax.imageio.ImageIO.write(image, fmt, out)
    return bytes(out.toByteArray())
